"""Identity resolution: cross-facility keys and detection of duplicate person records."""
