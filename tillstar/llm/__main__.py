"""Run one operator with production settings on a directory of corpus tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from tillstar.llm import queries
from tillstar.llm.token_shards import write_token_shards
from tillstar.llm.tokens import Vocabulary
from tillstar.session import build_session

JOBS = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "languages": queries.language_spans,
    "near-duplicates": queries.simhash_components,
    "neighbours": queries.approximate_neighbours,
    "licenses": queries.license_matches,
    "top-k": queries.exact_top_products,
    "mix": queries.source_mix,
    "pack": queries.packed_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillstar.llm", description=__doc__)
    parser.add_argument("job", choices=[*JOBS, "shards"])
    parser.add_argument(
        "--data", required=True, help="the folder with documents, labels and embeddings"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--vocabulary",
        help="for shards: a rank file; by default the one in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--key", default="epoch-0", help="for shards: the key of the training order"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "shards":
        docs_df = queries.read_corpus_table(spark, args.data, "documents")
        write_token_shards(
            docs_df, Vocabulary.load(args.vocabulary), args.output, key=args.key
        )
    else:
        JOBS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
