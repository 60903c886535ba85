"""Tables and shuffles that operators on text keep on disk at once."""

from topicnb.llm import quality


def test_measured_lines_are_stored_once(spark, monkeypatch):
    texts = [f"one line of text number {k}\nand a line that all hold" for k in range(30)]
    tables, dropped, left = [], [], []
    save, drop, boilerplate = quality.saved, quality.drop, quality.boilerplate
    monkeypatch.setattr(quality, "saved", lambda rows, purpose: tables.append(save(rows, purpose)) or tables[-1])
    monkeypatch.setattr(quality, "drop", lambda table: dropped.append(table) or drop(table))
    monkeypatch.setattr(quality, "boilerplate", lambda rows: left.extend(t.columns for t in tables if all(t is not d for d in dropped)) or boilerplate(rows))
    assert quality.judged(spark.createDataFrame([(k, t, "s") for k, t in enumerate(texts)], "doc_id long, text string, source string")).count() == 30
    assert left and all("lines" not in columns for columns in left)
