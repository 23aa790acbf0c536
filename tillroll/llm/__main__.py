"""Run a corpus job: ``python -m tillroll.llm JOB FOLDER [options]``."""

from tillroll.cli import main
from tillroll.llm import queries

JOBS = [
    queries.simhash_groups,
    queries.nearest_embeddings,
    queries.packed_sequences,
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.document_languages,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.balanced_shards,
]

if __name__ == "__main__":
    main(topics={"corpus": JOBS})
