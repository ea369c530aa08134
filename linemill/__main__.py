"""Run a job with ``python -m linemill``, or pass this file to ``spark-submit``."""

from linemill.cli import main

if __name__ == "__main__":
    main()
