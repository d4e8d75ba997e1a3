"""Unicode ranges of scripts written without spaces, where each character is treated as a word."""

# Regex character class ranges for Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
