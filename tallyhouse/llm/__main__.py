"""Write one report about a corpus folder as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import queries
from tallyhouse.session import create_session
from tallyhouse.sources.scratch import temporary_intermediates

REPORTS = {
    report.__name__: report
    for report in (
        queries.near_duplicate_classes,
        queries.passage_removals,
        queries.benchmark_contamination,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.license_findings,
        queries.document_languages,
        queries.language_model_scores,
        queries.token_counts,
        queries.bpe_digests,
    )
}


@temporary_intermediates()
def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and write the requested report."""
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark items"
    )
    parser.add_argument("output", help="a new folder for the report")
    args = parser.parse_args(arguments)
    REPORTS[args.report](create_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
