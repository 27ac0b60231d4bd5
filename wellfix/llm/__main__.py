from wellfix.cli import main
from wellfix.jobs import discover_jobs
from wellfix.llm import jobs

if __name__ == "__main__":
    main(
        jobs=discover_jobs(jobs),
        description="Prepare a text corpus for training a language model.",
    )
