"""Entry point for `python -m fundtrail` and `spark-submit`."""

from fundtrail.cli import main

if __name__ == "__main__":
    main()
