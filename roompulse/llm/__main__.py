"""Apply a corpus operator to the tables of a folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from roompulse.llm import queries
from roompulse.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_rules,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.deduplicated_lines,
    queries.near_copy_groups,
    queries.near_copy_vectors,
    queries.source_mix,
    queries.packed_sequences,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="roompulse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("corpus", help="folder with the corpus tables")
        subparser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    spark = build_session(f"roompulse-{args.job.__name__}")
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
