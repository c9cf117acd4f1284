"""Entry point for `python -m stargauge` and spark-submit."""

from stargauge.cli import main

if __name__ == "__main__":
    main()
