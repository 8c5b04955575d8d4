"""Writers for report files, hourly directories, quarantined records and versioned tables."""
