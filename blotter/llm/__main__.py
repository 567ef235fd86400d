"""CLI entry point for the training data jobs: `python -m blotter.llm JOB DATA_DIR [options]`."""

from blotter.cli import build_parser, main
from blotter.llm import (
    chat,
    exact_dedup,
    licenses,
    mixing,
    neighbours,
    packing,
    pseudonyms,
    quality,
    revisits,
    simhash,
)

JOBS = (
    revisits.archived_pages,
    revisits.deduplicated_archives,
    quality.document_quality,
    exact_dedup.exact_duplicates,
    simhash.near_duplicates,
    licenses.license_report,
    pseudonyms.pseudonymised_documents,
    neighbours.nearest_neighbours,
    mixing.source_mix,
    packing.packed_documents,
    chat.formatted_conversations,
)
PARSER = build_parser(
    {job.__name__: job for job in JOBS}, "Prepare text for training language models."
)

if __name__ == "__main__":
    main(parser=PARSER)
