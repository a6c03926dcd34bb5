"""Command-line entry point for the corpus plans: ``python -m flagpost.llm <plan> <data_dir> <output>``."""

import argparse
from collections.abc import Sequence

from flagpost.llm import plans
from flagpost.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.quality_verdicts,
        plans.url_verdicts,
        plans.toxicity_scores,
        plans.language_scores,
        plans.near_duplicates,
        plans.source_mix,
        plans.bpe_round_trip,
        plans.token_stream,
        plans.shuffled_shards,
        plans.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan over a folder of tables, and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="flagpost.llm", description=main.__doc__)
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    PLANS[args.plan](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
