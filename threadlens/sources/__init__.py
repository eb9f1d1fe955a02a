"""Fixed schemas, table readers and file sinks."""
