"""Default word lists and homoglyph mappings for the toxicity filter."""

# Abusive English terms by weight. A trailing * matches any suffix. One term of weight 2 is enough
# to flag a text of typical length; lower-weight terms only do so in combination.
TERMS_BY_WEIGHT = {
    2.0: (
        "asshole*",
        "bitch*",
        "cunt*",
        "dickhead*",
        "fuck off",
        "fuck you",
        "i will kill you",
        "kill yourself",
        "motherfuck*",
        "piece of shit",
    ),
    0.9: (
        "bastard*",
        "cretin*",
        "dumbass*",
        "fuck*",
        "idiot*",
        "imbecile*",
        "loser",
        "losers",
        "moron*",
        "scum",
        "scumbag*",
        "stupid",
        "subhuman",
    ),
    0.7: (
        "bullshit",
        "clown",
        "clowns",
        "disgusting",
        "dumb",
        "filth",
        "jerk",
        "pathetic",
        "shit",
        "shut up",
        "trash",
        "vermin",
        "worthless",
    ),
}

# Harmless phrases that contain a listed term.
EXCEPTION_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

# Maps each Latin letter to the digits, symbols, and Cyrillic and Greek letters substituted for it.
# "1" can replace either i or l, so both letters are normalized to i.
HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8вВβΒ",
    "c": "сСϲ¢",
    "d": "ԁ",
    "e": "3€еЕεΕ",
    "g": "9ɡ",
    "h": "нНһΗ",
    "i": "1lіІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
