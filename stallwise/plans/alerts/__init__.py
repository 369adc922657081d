"""The deep-discount alert, plus jobs for tuning it and analyzing its results."""
