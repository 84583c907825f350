"""``python -m blotter <job> --input ... --output ...``: run one batch job."""

from blotter.cli import main

main()
