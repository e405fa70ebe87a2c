"""Apply one operator to a folder of tables, and write its result as Parquet."""

import argparse

from quayside.llm import jobs
from quayside.llm.chat import format_chats
from quayside.session import get_session, write_parquet

JOBS = {
    "quality": jobs.quality_verdicts,
    "mix": jobs.source_mix,
    "passages": jobs.deduplicated_passages,
    "lines": jobs.deduplicated_lines,
    "chat": lambda spark, data_dir: format_chats(
        jobs.read_table(spark, data_dir, "conversations")
    ),
    "simhash": jobs.simhash_components,
    "pages": jobs.page_texts,
    "score": jobs.language_model_scores,
    "decontaminate": jobs.benchmark_overlap,
    "pii": jobs.personal_data,
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="quayside.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder that holds <table>.parquet")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    write_parquet(JOBS[args.job](get_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
