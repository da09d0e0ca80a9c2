"""Report plans over the clinic tables, their SQL cross-checks and the nightly run."""
