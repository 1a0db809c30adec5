"""Token ids of single words equal the tokenizer's own for whole texts."""

import struct
import sys
import unicodedata

from variantlake.llm import packing


def test_every_letter_inside_a_word():
    ids_of = packing.WordIds(packing.default_tokenizer())
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if c.isalpha()]
    assert len(letters) > 100_000
    for at in range(0, len(letters), 500):
        text = " ".join(f"ab{c}cd, {c}." for c in letters[at:at + 500])
        want = ids_of.tokenizer.encode(text, add_special_tokens=False).ids
        got = ids_of.of(text.encode())
        assert list(struct.unpack(f"<{len(got) // 4}I", got)) == want, (hex(ord(letters[at])))


def test_decomposed_and_mixed_words():
    ids_of = packing.WordIds(packing.default_tokenizer())
    texts = ["İstanbul İ. İ' ΣΑΣ ΟΔΟΣ, straße ŒUVRE Ǆ", "한국어 각각 가까이. ᄀ ᅡ각", "पढ़ना ड़ढ़ फ़िल्म",
             "áéíóú don't l'été x's 3rd a1b2 é ́a", "ﬁn  a b   c\x1cd"]
    for text in texts:
        for form in ("NFC", "NFD", "NFKD"):
            t = unicodedata.normalize(form, text)
            got = ids_of.of(t.encode())
            assert list(struct.unpack(f"<{len(got) // 4}I", got)) == \
                ids_of.tokenizer.encode(t, add_special_tokens=False).ids, (form, text)
