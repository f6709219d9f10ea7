"""Run one job on a directory containing documents, pages, benchmark and labels as <name>.parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from farelake.llm.cotraining import cotrained_quality
from farelake.llm.decontamination import benchmark_decontamination
from farelake.llm.licenses import license_scan
from farelake.llm.lm_scoring import context_mixing_scores
from farelake.llm.minhash import minhash_dedup
from farelake.llm.mixing import source_mixture
from farelake.llm.page_diff import html_main_text
from farelake.llm.quality_rules import perplexity_rules
from farelake.llm.secret_scan import secret_scan
from farelake.llm.token_shards import wavelet_token_shards
from farelake.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        html_main_text,
        license_scan,
        secret_scan,
        perplexity_rules,
        cotrained_quality,
        context_mixing_scores,
        minhash_dedup,
        benchmark_decontamination,
        source_mixture,
        wavelet_token_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument("source_dir")
        subparser.add_argument(
            "--output", help="new folder to save the result in, as Parquet"
        )
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.source_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
