"""Column encryption: AES-256 in CBC mode with a random IV, as URL-safe base64 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encrypt_text(col: Column, key: bytes) -> Column:
    """URL-safe base64 of IV || AES-CBC(PKCS#7) ciphertext of the UTF-8 text; NULL stays NULL.

    Spark's ``aes_encrypt`` draws a fresh random 16-byte IV per value in CBC mode and
    puts it in front of the ciphertext.
    """
    _check_key(key)
    raw = F.aes_encrypt(F.encode(col, "UTF-8"), F.lit(key), F.lit("CBC"), F.lit("PKCS"))
    return F.translate(F.base64(raw), "+/\r\n", "-_")  # without the line breaks of long values


def decrypt_text(col: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_text`; a wrong key fails."""
    _check_key(key)
    raw = F.unbase64(F.translate(col, "-_", "+/"))
    return F.decode(F.aes_decrypt(raw, F.lit(key), F.lit("CBC"), F.lit("PKCS")), "UTF-8")


def try_decrypt_text(col: Column, key: bytes) -> Column:
    """:func:`decrypt_text`, with NULL for whatever does not decrypt to valid UTF-8.

    Only padded URL-safe base64 of an IV and one or more whole blocks is tried.
    """
    _check_key(key)
    sealed = F.when(col.rlike(r"\A[A-Za-z0-9_-]+={0,2}\z") & (F.length(col) % 4 == 0), col)
    raw = F.try_to_binary(F.translate(sealed, "-_", "+/"), F.lit("base64"))
    whole = F.when((F.length(raw) >= 32) & (F.length(raw) % 16 == 0), raw)
    text = F.try_aes_decrypt(whole, F.lit(key), F.lit("CBC"), F.lit("PKCS")).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _check_key(key: bytes) -> None:
    if not isinstance(key, (bytes, bytearray)) or len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
