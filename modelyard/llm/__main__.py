"""Run a corpus job: ``python -m modelyard.llm <job> [options]``."""

from modelyard import llm
from modelyard.cli import main

if __name__ == "__main__":
    main(packages=[llm])
