"""Entry point for ``python -m svframes`` and for spark-submit."""

from svframes.cli import main

if __name__ == "__main__":
    main()
