"""Multilingual lexicons that map tokens to the input symbols of the abuse grammar.

Each language lists its words by class. ``WORD`` holds common words used for language detection. A word listed in
several languages takes its class from the one with the most matches in the text: "die" is ``HARM`` only in English.
"""

from collections.abc import Callable, Mapping, Sequence

from tidewatt.llm.abuse_grammar import BREAK, HARM, INSULT, PAUSE, SLIGHT, STOP, WORD
from tidewatt.llm.abuse_lexicon import STEM_LENGTHS

# Maps each word class to its lowercase, space-separated words. A slight is a word that also has harmless uses.
Language = Mapping[str, str]

ENGLISH = {
    WORD: "a an and are for i in is it of that the this to was with",
    INSULT: "asshole bastard bitch cretin dumbass idiot idiotic idiots imbecile jackass moron moronic morons scumbag",
    SLIGHT: "clown coward creep disgusting dumb fool freak garbage jerk liar loser losers pathetic pig scum stupid "
    "trash ugly useless vermin worthless",
    "intensifier": "absolute bloody complete damn fucking such total utter",
    "intent": "deserve deserves going gonna hope i'll shall should we'll will",
    HARM: "beat burn choke destroy die hang hurt kill murder punch shoot stab strangle",
    "target": "he he's her him she she's them they they're u ur you you're your yourself yourselves",
    "negation": "ain't aren't can't cannot didn't doesn't don't isn't never no nobody not wasn't won't wouldn't",
    "report": "according alleged called claimed claims quoted reported said says shouted told tweeted wrote",
    PAUSE: "although but however yet",
}
GERMAN = {
    WORD: "auf bist das dem den der die ein eine hang her ich in ist mit stab und von zu",
    INSULT: "arschloch drecksau dummkopf idiot idioten mistkerl schwachkopf trottel vollidiot",
    SLIGHT: "abschaum dumm feigling hässlich lügner schwein versager widerlich",
    "intensifier": "blöder elender verdammte verdammter",
    "intent": "hoffe sollst sollte verdienst werde werden will",
    HARM: "erschießen erstechen erwürgen sterben töten umbringen verprügeln",
    "target": "dein deine dich dir du euch ihn ihr",
    "negation": "kein keine keinen nicht nie niemals niemand",
    "report": "behauptete nannte rief sagt sagte schrieb",
    PAUSE: "aber obwohl sondern",
}
SPANISH = {
    WORD: "a con de del el en es la las los por que un una y yo",
    INSULT: "cabrón cretino gilipollas idiota idiotas imbécil pendejo",
    SLIGHT: "asqueroso basura cerdo cobarde estúpida estúpido inútil mentiroso payaso tonta tonto",
    "intensifier": "jodido maldita maldito",
    "intent": "mereces ojalá vamos vas voy",
    HARM: "apuñalar disparar estrangular golpear matar matarte morir",
    "target": "eres sois te ti tú usted ustedes vosotros",
    "negation": "jamás nadie ningún no nunca",
    "report": "afirmó dice dijo escribió gritó llamó según",
    PAUSE: "aunque pero sino",
}
FRENCH = {
    WORD: "dans de des du en es est et je la le les pour que un une",
    INSULT: "abruti connard connasse crétin d'abruti d'idiot d'imbécile idiot idiote imbécile salaud",
    SLIGHT: "débile dégoûtant lâche menteur minable ordure porc stupide",
    "intensifier": "espèce foutu putain",
    "intent": "allons j'espère mérites vais vas",
    HARM: "crever étrangler frapper mourir poignarder tabasser tuer",
    "target": "t'es te toi tu vous",
    "negation": "aucun jamais ne pas",
    "report": "affirme crié déclaré dit écrit selon",
    PAUSE: "cependant mais pourtant",
}
LANGUAGES = (ENGLISH, GERMAN, SPANISH, FRENCH)
PUNCTUATION = {"quote": '"“”„«»', PAUSE: ",:", STOP: ".;!?。！？", BREAK: "\n"}


def build_token_classifier(
    languages: Sequence[Language], terms: Mapping[str, str]
) -> Callable[[set[str]], dict[str, str]]:
    """Build a classifier for a text's distinct tokens. Learned words take precedence, then lexicons, then stems.

    If languages tie on matches in the text, the first one is used. Words with a grammar role keep their class,
    even though a word like "you" may be correlated with toxic documents.
    """
    lexicons = [
        {word: name for name, words in lang.items() for word in words.split()}
        for lang in reversed(languages)
    ]
    lexicons.append(
        {char: name for name, chars in PUNCTUATION.items() for char in chars}
    )
    stem_prefixes = {term[: STEM_LENGTHS[0]] for term in terms if term.endswith("*")}

    def classify_by_stem(word: str) -> str:
        stems = (
            f"{word[:length]}*"
            for length in reversed(STEM_LENGTHS)
            if length < len(word)
        )
        return next((terms[stem] for stem in stems if stem in terms), WORD)

    def classify_tokens(
        tokens: set[str], min_stem_length: int = STEM_LENGTHS[0]
    ) -> dict[str, str]:
        classes = {
            word: classify_by_stem(word)
            for word in tokens
            if word[:min_stem_length] in stem_prefixes
        }
        for matches in sorted(
            ({word: lex[word] for word in lex.keys() & tokens} for lex in lexicons),
            key=len,
        ):
            classes |= matches
        learned = (
            word
            for word in terms.keys() & tokens
            if classes.get(word, WORD) in (WORD, INSULT, SLIGHT)
        )
        return classes | {word: terms[word] for word in learned}

    return classify_tokens
