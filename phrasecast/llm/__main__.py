"""Run one training-data query over a dataset and write its rows to a new Parquet folder."""

import argparse

from phrasecast.llm.queries import QUERIES
from phrasecast.scaling.scratch import scratch_scope
from phrasecast.session import build_session, configure_shuffle_partitions


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m phrasecast.llm", description=__doc__
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = build_session()
    configure_shuffle_partitions(spark, args.data_dir)
    with scratch_scope(spark):
        queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
