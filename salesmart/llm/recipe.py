"""Configuration for building a training set from a corpus. Adjust these values for your data."""

from salesmart.functions.expressions import listed, literal
from salesmart.llm.mixing import MixtureLevel

SEED = 42
NUM_SHARDS = 24

# Sources for each domain. Unlisted sources are treated as general web text.
DOMAINS = {
    "books": ("src1", "src2", "src3", "src4"),
    "news": ("src5", "src6", "src7", "src8", "src9"),
    "forums": ("src10", "src11", "src12", "src13", "src14"),
}
_DOMAIN_CASES = " ".join(
    f"WHEN source IN ({listed(map(literal, sources))}) THEN {literal(domain)}"
    for domain, sources in DOMAINS.items()
)

# Target weights by domain, by language within a domain, and by source within a language.
MIXTURE_LEVELS = (
    MixtureLevel(
        f"CASE {_DOMAIN_CASES} ELSE 'web' END",
        {"web": 0.4, "books": 0.25, "news": 0.2, "forums": 0.15},
    ),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, default_weight=0.05
    ),
    MixtureLevel("source"),
)
# Maximum number of times a document can appear in the training mixture.
MAX_EPOCHS = 3
# Fraction of tokens the pipeline keeps. It does not upsample, since it has just deduplicated.
PIPELINE_BUDGET_SHARE = 0.8
