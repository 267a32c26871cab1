"""Generate synthetic training data for the secret tagger by inserting fake credentials into text.

Real credentials are scarce and must not be shared, so the tagger is trained on random ones in
common formats, along with hard negatives: harmless strings that resemble credentials.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from tallyward.llm.secret_tagger import Example

_ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "code": string.ascii_uppercase + string.digits,
    "plain": string.ascii_lowercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "typed": string.ascii_letters + string.digits * 2 + "!#$%&*",
}

# In all templates, <alphabet:min-max> expands to random characters and {} marks the secret.
_SECRET_TEMPLATES = (
    "<hex:32-64>",
    "<HEX:32-40>",
    "<mixed:20-48>",
    "<plain:24-40>",
    "<mixed:1-1><base64:38-38><mixed:1-1>",
    "AKIA<code:16-16>",
    "ghp_<mixed:36-36>",
    "sk-<mixed:32-48>",
    "sk_live_<mixed:24-24>",
    "xoxb-<digit:11-12>-<mixed:24-24>",
    "AIza<url64:34-34><mixed:1-1>",
    "eyJ<url64:17-33>.eyJ<url64:30-60>.<url64:42-42><mixed:1-1>",
)
_SECRET_CONTEXTS = (
    "{}",
    "with the key {}",
    'token = "{}"',
    "api_key: {}",
    '"client_secret": "{}",',
    "export ACCESS_KEY={}",
    "credentials = '{}'",
    "Authorization: Bearer {}",
    "--auth {}",
    "https://<lower:4-9>.com/v1?key={}",
)
_PASSWORD_TEMPLATES = (
    "<mixed:2-3><typed:6-14><digit:1-2>",
    "<upper:1-1><lower:4-8><digit:2-4>",
)
_PASSWORD_CONTEXTS = (
    "password: {}",
    "my password is {}",
    'pwd="{}"',
    "DB_PASS={}",
    "passphrase {}",
    "postgres://<lower:4-8>:{}@<lower:4-9>.net",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "+<digit:1-2> (<digit:3-3>) <digit:3-3>-<digit:4-4>",
    "<digit:8-19>",
    "20<digit:2-2>-<digit:2-2>-<digit:2-2>T<digit:2-2>:<digit:2-2>Z",
    "<lower:3-9>.<plain:1-4>@<lower:3-6><digit:0-1>.<lower:4-9>.com",
    "https://www.<lower:4-12>.org/<lower:2-9>/<digit:2-6>.html?page=<digit:1-2>",
    "id <hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "commit <hex:7-10>",
    "version <digit:1-1>.<digit:1-2>.<digit:1-2>",
    "<upper:2-4>-<upper:2-3> <digit:1-1>.<digit:1-1>",
    "<lower:3-6><upper:1-1><lower:3-9><upper:1-1><lower:3-9>(<lower:1-5>)",
    "<upper:3-9>_<upper:3-9>=<digit:1-5>",
    '<lower:3-9> = "<lower:3-12>"',
    "<lower:3-9>: <lower:3-12>",
    "/usr/<lower:3-8>/<lower:3-8>_<digit:1-3>.<lower:2-3>",
    "<lower:18-40>",
    "<upper:1-1><lower:18-40>",
    "<upper:12-30>",
    "the password is never stored",
    "a secret ballot",
    "each token has a key",
)


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    return re.sub(r"<(\w+):(\d+)-(\d+)>", expand_placeholder, template)


def generate_example(background: str, rng: Random) -> Example:
    """Insert a hard negative and, with 75% probability, a secret at random word boundaries."""
    tokens = re.findall(r"\S+\s*", background + " ")
    tokens.insert(
        rng.randint(0, len(tokens)),
        _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng) + " ",
    )
    if rng.random() < 0.25:
        return "".join(tokens), []
    is_password = rng.random() < 0.25
    template_groups = (
        (_PASSWORD_TEMPLATES, _PASSWORD_CONTEXTS)
        if is_password
        else (_SECRET_TEMPLATES, _SECRET_CONTEXTS)
    )
    secret, context = (
        _fill_template(rng.choice(templates), rng) for templates in template_groups
    )
    prefix, suffix = context.split("{}")
    insert_idx = rng.randint(0, len(tokens))
    before = "".join(tokens[:insert_idx]) + prefix
    after = suffix + rng.choice([" ", " ", "\n", ". "]) + "".join(tokens[insert_idx:])
    return before + secret + after, [(len(before), len(before) + len(secret))]


def generate_examples(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples by cycling through ``backgrounds``, which must be secret-free."""
    rng, backgrounds = Random(seed), backgrounds or [""]
    return [
        generate_example(backgrounds[i % len(backgrounds)], rng) for i in range(count)
    ]
