"""Command-line entry point: `python -m quayline.llm JOB INPUT [--result FOLDER]`."""

from quayline.cli import main
from quayline.llm import jobs

CATALOG = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.dedup_lines,
        jobs.dedup_passages,
        jobs.near_duplicate_groups,
        jobs.language_model_scores,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.chat_texts,
        jobs.nearest_neighbours,
        jobs.document_fingerprints,
        jobs.token_alignments,
        jobs.best_fit_pieces,
        jobs.source_divergence,
    )
}

if __name__ == "__main__":
    main(catalog=CATALOG)
