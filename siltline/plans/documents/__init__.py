"""Message decoding, schema inference and document flattening."""
