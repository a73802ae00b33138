"""Run one corpus job on a directory of input tables and write the result as Parquet."""

import argparse

from chainkpi.llm import queries
from chainkpi.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_languages,
        queries.quality_scores,
        queries.license_report,
        queries.document_fingerprints,
        queries.near_duplicate_documents,
        queries.near_duplicate_vectors,
        queries.repeated_passages,
        queries.token_round_trip,
        queries.packed_pieces,
        queries.archive_round_trip,
    )
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m chainkpi.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    JOBS[arguments.job](build_session(), arguments.data_dir).write.parquet(
        arguments.output
    )
