"""Run as `python -m tallyflow`, or pass this file to `spark-submit`."""

from tallyflow.cli import main

if __name__ == "__main__":
    main()
