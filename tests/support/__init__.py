"""Reference implementations for validating Spark results, using plain Python and OpenSSL's AES."""
