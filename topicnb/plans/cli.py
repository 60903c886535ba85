"""Command line: ``python -m topicnb.plans.cli TRAIN TEST PREFIX REDUCERS``.

Trains on the TRAIN corpus, classifies TEST, stores every output under
PREFIX and prints ``Percent correct: C/T = P%``. The exit status is non-zero
when any stage fails.
"""

from __future__ import annotations

import argparse
import sys

from topicnb.plans.train import train_and_evaluate
from topicnb.session import build_session

# The four top-level topic codes of the newswire corpus.
DEFAULT_CLASSES = ("CCAT", "ECAT", "GCAT", "MCAT")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("train")
    p.add_argument("test")
    p.add_argument("prefix")
    p.add_argument("reducers", type=int)
    p.add_argument("--format", choices=["parquet", "text"], default="text")
    p.add_argument("--classes", default=",".join(DEFAULT_CLASSES))
    p.add_argument("--match", choices=["substring", "code"], default="substring")
    p.add_argument("--resume", action="store_true")
    args = p.parse_args(argv)
    spark = build_session()
    try:
        train_and_evaluate(spark, args.train, args.test, args.prefix, args.reducers,
                           args.classes.split(","), rule=args.match, fmt=args.format,
                           resume=args.resume)
    except Exception as exc:
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
