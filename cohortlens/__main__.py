"""``python -m cohortlens <job> ...``: see :mod:`cohortlens.plans.cli`."""

from cohortlens.plans.cli import main

if __name__ == "__main__":
    main()
