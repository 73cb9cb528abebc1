"""Input table maintenance: loads, corrections, purges, audits and identity resolution."""
