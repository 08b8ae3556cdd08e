"""Entry point for `python -m genetally` and `spark-submit`."""

from genetally.cli import main

if __name__ == "__main__":
    main()
