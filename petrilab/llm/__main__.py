"""Command-line entry point for the corpus jobs: ``python -m petrilab.llm JOB ARGUMENTS``."""

from petrilab.cli import main
from petrilab.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.aligned_line_dedup,
        queries.benchmark_contamination,
        queries.document_shards,
        queries.importance_sample,
        queries.licence_notices,
        queries.packed_sequences,
        queries.quality_verdicts,
        queries.repeated_spans,
        queries.secret_findings,
        queries.simhash_groups,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
