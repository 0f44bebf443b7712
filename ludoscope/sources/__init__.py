"""Raw inputs: declared schemas, readers, literal-line parsing and table storage."""
