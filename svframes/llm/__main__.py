"""Command-line entry point for the corpus jobs."""

from svframes.cli import main
from svframes.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        description="Prepare a text corpus on Spark.",
    )
