"""Key management for envelope encryption.

Each tenant, called a *scope*, has three secrets: a data key (`dek`), an `iv` and an `aad`. They are
always stored *wrapped*, that is, encrypted with a key-encryption key (KEK) from the vault. Rotating
a KEK therefore re-wraps three small values per tenant and never touches the data.
"""
