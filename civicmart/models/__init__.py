"""The nine models: three staging views over the raw snapshots, four dimensions and two fact tables."""
