"""Reference implementation of the ciphertext format, using AES-256-GCM from the system OpenSSL."""

import base64
import binascii
import ctypes
import ctypes.util
import os
import re

_GET_TAG, _SET_TAG = 0x10, 0x11

_openssl = ctypes.CDLL(ctypes.util.find_library("crypto"))
_openssl.EVP_CIPHER_CTX_new.restype = ctypes.c_void_p
_openssl.EVP_aes_256_gcm.restype = ctypes.c_void_p


def seal(plaintext: str, key: str, aad: str = "", iv: str | None = None) -> str:
    nonce = os.urandom(12) if iv is None else iv.encode()
    return base64.b64encode(
        nonce + _gcm(key, nonce, aad, plaintext.encode(), None)
    ).decode()


def unseal(ciphertext: str | None, key: str | None, aad: str = "") -> str | None:
    payload = decode(ciphertext)
    if key is None or len(payload) < 28:
        return None
    plaintext = _gcm(key, payload[:12], aad, payload[12:-16], payload[-16:])
    return None if plaintext is None else plaintext.decode()


def decode(encoded: str | None) -> bytes:
    try:
        return base64.b64decode(re.sub("[^A-Za-z0-9+/=]", "", encoded or "") + "==")
    except binascii.Error:
        return b""


def well_formed(ciphertext: str | None) -> bool:
    encoded = re.sub("[\r\n]", "", ciphertext or "")
    match = re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", encoded
    )
    return bool(match) and len(decode(encoded)) >= 28


def _gcm(key: str, iv: bytes, aad: str, data: bytes, tag: bytes | None) -> bytes | None:
    """Encrypt and append the tag if none is given; otherwise verify it and decrypt."""
    context = ctypes.c_void_p(_openssl.EVP_CIPHER_CTX_new())
    cipher = ctypes.c_void_p(_openssl.EVP_aes_256_gcm())
    out = ctypes.create_string_buffer(len(data) + 16)
    out_len = ctypes.byref(ctypes.c_int())
    try:
        _openssl.EVP_CipherInit_ex(
            context, cipher, None, key.encode(), iv, int(tag is None)
        )
        _openssl.EVP_CipherUpdate(
            context, None, out_len, aad.encode(), len(aad.encode())
        )
        _openssl.EVP_CipherUpdate(context, out, out_len, data, len(data))
        result = out.raw[: len(data)]
        if tag is not None:
            _openssl.EVP_CIPHER_CTX_ctrl(context, _SET_TAG, 16, tag)
            return (
                result
                if _openssl.EVP_CipherFinal_ex(context, out, out_len) > 0
                else None
            )
        _openssl.EVP_CipherFinal_ex(context, out, out_len)
        _openssl.EVP_CIPHER_CTX_ctrl(context, _GET_TAG, 16, out)
        return result + out.raw[:16]
    finally:
        _openssl.EVP_CIPHER_CTX_free(context)
