"""Extract schemas, readers, staging and table publishing."""
