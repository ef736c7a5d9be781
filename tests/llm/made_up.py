"""Invented text for the tests."""


def prose(seed: int, n: int) -> str:
    """Made-up words for the tests, different for each seed."""
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 100003}" for i in range(n))
