"""Operators that prepare text for training language models.

They take DataFrames with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.
"""

from echoless.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    questions_and_answers,
    with_leaks,
)
from echoless.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from echoless.llm.language import LanguageProfiles, ProfileSpace, keep_languages
from echoless.llm.ngram_model import NgramModel
from echoless.llm.packing import assemble_sequences, pack_documents
from echoless.llm.quality_classifier import QualityClassifier
from echoless.llm.quality_rules import (
    Policy,
    Rule,
    ablate_rules,
    apply_policy,
    compare_policies,
    mask_of,
    read_ledger,
    rule_ledger,
    write_ledger,
)
from echoless.llm.repeats import remove_repeats
from echoless.llm.sanitization import PrivacyPolicy, sanitize, with_sanitized
from echoless.llm.token_files import TokenFiles, write_token_files
from echoless.llm.vocabulary import encode_corpus

__all__ = [
    "LanguageProfiles",
    "LeakRule",
    "NgramModel",
    "Policy",
    "PrivacyPolicy",
    "ProfileSpace",
    "QualityClassifier",
    "Rule",
    "Similarity",
    "TokenFiles",
    "ablate_rules",
    "apply_policy",
    "assemble_sequences",
    "compare_policies",
    "drop_contaminated",
    "drop_near_duplicates",
    "encode_corpus",
    "keep_languages",
    "mask_of",
    "pack_documents",
    "questions_and_answers",
    "read_ledger",
    "remove_repeats",
    "rule_ledger",
    "sanitize",
    "similar_pairs",
    "similarity_classes",
    "with_leaks",
    "with_sanitized",
    "write_ledger",
    "write_token_files",
]
