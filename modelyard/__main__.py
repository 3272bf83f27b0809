"""Entry point for ``python -m modelyard <job> [options]``. This file can also be passed to ``spark-submit``."""

from modelyard.cli import main

if __name__ == "__main__":
    main()
