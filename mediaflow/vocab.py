"""IRIs of the vocabularies the feeds and knowledge-base dumps use.

These are plain data: the namespaces the collectors write and the predicates the
extraction jobs look for.  Jobs take them as defaults so another deployment can
pass its own.
"""

# Namespaces of the RDF vocabularies in feed messages and dumps.
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
XSD = "http://www.w3.org/2001/XMLSchema#"
DCTERMS = "http://purl.org/dc/terms/"
SIOC = "http://rdfs.org/sioc/ns#"
MA = "http://www.w3.org/ns/ma-ont#"
PROV = "http://www.w3.org/ns/prov#"
MV = "http://vocab.mediawatch.example/ns#"
FOAF = "http://xmlns.com/foaf/0.1/"

# Knowledge base and the English wiki whose links map onto it.
KB_RESOURCE = "http://kb.example/resource/"
KB_THUMBNAIL = "http://kb.example/ontology/thumbnail"
EN_WIKI = "http://en.wiki.example/wiki/"

RDF_TYPE = RDF + "type"
RDFS_LABEL = RDFS + "label"
FOAF_DEPICTION = FOAF + "depiction"

# Media item types and their fields.
NEWS_ARTICLE = MV + "NewsArticle"
MICRO_POST = SIOC + "MicroPost"
MEDIA_RESOURCE = MA + "MediaResource"
MEDIA_TYPES = (NEWS_ARTICLE, MICRO_POST, MEDIA_RESOURCE)

CREATED = DCTERMS + "created"
LANGUAGE = DCTERMS + "language"
TITLE = DCTERMS + "title"
SOURCE = DCTERMS + "source"
RELATED = DCTERMS + "related"
DESCRIPTION = DCTERMS + "description"
CONTENT = SIOC + "content"
TOPIC = SIOC + "topic"

# Annotations.
HAS_ANNOTATION = MV + "hasAnnotation"
HAS_ENTITY = MV + "hasEntity"
HAS_CONFIDENCE = MV + "hasConfidence"

# Tracks and segments.
SUBTITLE_TRACK = MA + "SubtitleTrack"
AUDIO_TRACK = MA + "AudioTrack"
VIDEO_TRACK = MA + "VideoTrack"
HAS_TRACK = MA + "hasTrack"
HAS_LANGUAGE = MA + "hasLanguage"
HAS_SUBTITLES = MV + "hasSubtitles"
HAS_RECOGNISED_SPEECH = MV + "hasRecognisedSpeech"
HAS_START_TIME = MV + "hasStartTime"
HAS_STREAM_POSITION = MV + "hasStreamPosition"
HAS_SUBTITLE_TEXT = MV + "hasSubittleText"  # the collectors spell it this way
HAS_ASR_TEXT = MV + "hasASRText"
HAS_ASR_ENGINE = MV + "hasASREngine"
HAS_CHANNEL = MV + "hasChannelId"

# Programme details that speech messages may carry for their programme.
HAS_PROG_DETAIL = MV + "hasProgDetail"
HAS_PD_TITLE = MV + "hasPDTitle"
HAS_PD_SOURCE = MV + "hasPDSource"
HAS_PD_START_TIME = MV + "hasPDStartTime"
HAS_PD_IMAGE_URL = MV + "hasPDImageUrl"

# Feed topics.
TOPIC_NEWS = "newsfeed"
TOPIC_SOCIAL = "social"
TOPIC_EPG = "epg"
TOPIC_SUBTITLES = "subtitles"
TOPIC_ASR = "asr"
TOPIC_OCR = "ocr"
ALL_TOPICS = (TOPIC_NEWS, TOPIC_SOCIAL, TOPIC_EPG, TOPIC_SUBTITLES, TOPIC_ASR, TOPIC_OCR)

# Per-message caps on extracted items and segments.
ITEM_CAP = 1000
SEGMENT_CAP = 200

# OCR segments carry only a stream position; start = 4 x position + this, in epoch seconds.
OCR_EPOCH_OFFSET_SECONDS = 1073741823.5
OCR_SECONDS_PER_POSITION = 4.0

# Segments that could not be attributed carry this programme.
PLACEHOLDER_PROGRAM = "http://tv.example/prog/-2"
