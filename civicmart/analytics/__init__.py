"""Transit, service request and weather reports built from the staging and warehouse models."""
