"""Regex rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule matching ``secret`` directly after the prefix ``lead``; both are Java regexes.

    Matches are leftmost and non-overlapping. A match whose secret has fewer than ``min_length``
    characters is discarded, but still consumes its input. ``lead`` must have no capturing group.
    """

    kind: str
    secret: str
    lead: str = ""
    min_length: int = 1

    @property
    def pattern(self) -> str:
        """The full regex, which captures the secret as group 1."""
        return f"(?:{self.lead})({self.secret})" if self.lead else f"({self.secret})"

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials in standard formats: PEM keys, JSON web tokens, HTTP authorization and URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"[A-Za-z0-9+/][A-Za-z0-9+/=\r\n]{30,}[A-Za-z0-9+/=]",
        lead=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule(
        "authorization", r"[\w.~+/=-]{16,}", lead=r"Authorization: (?:Bearer|Basic) "
    ),
    SecretRule("url_password", r"[^\s/@<>]{3,}+(?=@)", lead=r"://[^\s/:@]++:"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
