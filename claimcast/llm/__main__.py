"""Command-line entry point for the corpus jobs: ``python -m claimcast.llm JOB DATA_DIR``."""

from collections.abc import Sequence

from claimcast import cli
from claimcast.llm import jobs

JOBS = (
    jobs.url_verdicts,
    jobs.identified_languages,
    jobs.deduplicated_lines,
    jobs.near_duplicate_groups,
    jobs.license_report,
    jobs.secret_candidates,
    jobs.redacted_documents,
    jobs.source_schedule,
    jobs.encoded_documents,
    jobs.approximate_neighbours,
    jobs.exact_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    cli.run_job(
        cli.build_job_parser(
            jobs_by_name, __package__, "Prepare text or embeddings for training."
        ),
        argv,
    )


if __name__ == "__main__":
    main()
