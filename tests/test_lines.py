"""Line numbering per file, raw text reading and the parallel spread."""

import os

import pandas as pd

from topicnb import schemas
from topicnb.sources.corpus import record_ids
from topicnb.sources.lines import line_numbers, read_text_lines, read_text_pieces, spread, write_text_files


def _brute_force(rows):
    df = pd.DataFrame(rows, columns=["file_path", "byte_offset", "line"])
    df["line_no"] = df.sort_values("byte_offset").groupby("file_path").cumcount() + 1
    return {(r.file_path, r.byte_offset): r.line_no for r in df.itertuples()}


def test_numbering_with_one_large_file(spark):
    rows = [("/big.txt", 7 * i + (i % 3), f"L{i}") for i in range(3000)]
    rows += [(f"/small-{j}.txt", 100 * i, "x") for j in range(40) for i in range(j % 5 + 1)]
    df = spark.createDataFrame(rows, schemas.LINES).repartition(6)
    got = {(r.file_path, r.byte_offset): r.line_no
           for r in line_numbers(df, block_bytes=1000).collect()}
    assert got == _brute_force(rows)


def test_record_ids_flags_documents(spark):
    df = spark.createDataFrame([("/a", 5, "x\ty"), ("/a", 1, "no tab"), ("/b", 0, "")], schemas.LINES)
    rows = {(r.file_path, r.byte_offset): (r.line_no, r.is_document) for r in record_ids(df).collect()}
    assert rows == {("/a", 1): (1, False), ("/a", 5): (2, True), ("/b", 0): (1, False)}


def test_text_reader_offsets(spark, scratch):
    # Made-up corpus files for the test.
    texts = {"one.txt": ["CCAT\tfirst line", "", "no tab here", "ECAT\tcafé ünïcode"],
             "two.txt": ["GCAT\tonly line"]}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    got = read_text_lines(spark, scratch).collect()
    want = set()
    for name, lines in texts.items():
        offset = 0
        for line in lines:
            want.add((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    assert {(os.path.basename(r.file_path), r.byte_offset, r.line) for r in got} == want


def test_spread_only_when_too_few_splits(spark):
    one = spark.range(10).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(8)
    assert spread(many, 4).rdd.getNumPartitions() == 8


def test_carriage_returns_stay_in_the_line(spark, scratch):
    # Made-up lines, one with a bare carriage return and one ended by both characters.
    with open(f"{scratch}/a.txt", "wb") as file:
        file.write(b"CCAT\tone two\rthree\nECAT\tfour\r\nGCAT\tfive\n")
    rows = {r.byte_offset: r.line for r in read_text_lines(spark, scratch).collect()}
    assert rows == {0: "CCAT\tone two\rthree", 19: "ECAT\tfour\r", 30: "GCAT\tfive"}


def test_offsets_over_splits_and_pieces(spark, scratch):
    # Made-up lines: blank, repeated, with outer spaces, carriage returns and several scripts.
    texts = ["", " CCAT\tone ", "same", "same", "ECAT\tκαφές\r", " x", "MCAT\t" + "y" * 90]
    rows = [(f"/news/{k % 3} é=%.txt", 50 * k, texts[k % len(texts)]) for k in range(600)]
    write_text_files(spark.createDataFrame(rows, schemas.LINES).repartition(5), f"{scratch}/out", piece_bytes=7000)
    want, ends = set(), {}
    for path, _, line in sorted(rows):
        want.add((path, ends.get(path, 0), line))
        ends[path] = ends.get(path, 0) + len(line.encode()) + 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (before, "500"):  # the second one cuts every piece into splits
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert {tuple(r) for r in read_text_pieces(spark, f"{scratch}/out").collect()} == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_reading_without_offsets_shuffles_nothing(spark, scratch):
    with open(f"{scratch}/a.txt", "w") as file:
        file.write("CCAT\tone\nno tab\n")
    lines = read_text_lines(spark, scratch, offsets=False)
    assert {(r.byte_offset, r.line) for r in lines.collect()} == {(None, "CCAT\tone"), (None, "no tab")}
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
