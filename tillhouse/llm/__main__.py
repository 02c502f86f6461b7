"""Command-line entry point: `python -m tillhouse.llm JOB ...`"""

from tillhouse.cli import main
from tillhouse.llm import jobs

if __name__ == "__main__":
    main(catalogue=jobs)
