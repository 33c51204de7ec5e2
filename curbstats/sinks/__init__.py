"""Writers for text reports, partitioned report folders and CSV extracts, and the versioned,
bucketed ticket master table."""
