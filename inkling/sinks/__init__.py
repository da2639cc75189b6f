"""Writers: versioned result tables, the CSV report, the error log and the archive moves."""
