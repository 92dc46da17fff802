"""Adapters for trained models, imported lazily on the workers.

The trained span categorisers and the recommend text classifier are spaCy
pipelines shipped as archives; the encoder is a sentence-transformers model.
Ship archives with ``SparkContext.addArchive`` and name the unpacked model folders,
for span models in the registry's ``model_uri``.  A missing library raises when the model is first loaded, which
fails the job instead of silently skipping a stage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass


def _spacy():
    try:
        import spacy
    except ImportError as exc:
        raise RuntimeError("spaCy is required for trained span and text models") from exc
    return spacy


def model_folder(name: str) -> str:
    """A model's folder on the worker: an absolute path, or one inside a shipped archive."""
    from pyspark import SparkFiles

    return SparkFiles.get(name)


@dataclass(frozen=True)
class SpacySpanModels:
    """Model factory: the spaCy span model in the folder that ``model_uri`` names."""

    batch_size: int = 32

    def key(self, theme: str, model_uri: str | None) -> tuple:
        return ("spacy-span", model_uri)

    def load(self, theme: str, model_uri: str | None):
        if not model_uri:
            raise ValueError(f"the registry names no model for theme {theme!r}")
        nlp = _spacy().load(model_folder(model_uri))
        return _LoadedSpacySpans(nlp, self.batch_size)


class _LoadedSpacySpans:
    def __init__(self, nlp, batch_size):
        self.nlp = nlp
        self.batch_size = batch_size

    def predict(self, texts):
        out = []
        for doc in self.nlp.pipe(list(texts), batch_size=self.batch_size):
            spans = []
            if "sc" in doc.spans and "scores" in doc.spans["sc"].attrs:
                for i, (span, score) in enumerate(zip(doc.spans["sc"], doc.spans["sc"].attrs["scores"])):
                    spans.append((i, span.start_char, span.end_char, span.start, span.end, float(score)))
            out.append(spans)
        return out


@dataclass(frozen=True)
class SpacyTextClassifier:
    """A text categoriser; ``doc.cats`` in the pipeline's label order."""

    path: str

    def key(self) -> tuple:
        return ("spacy-textcat", self.path)

    def load(self):
        nlp = _spacy().load(model_folder(self.path))
        if "textcat" not in nlp.pipe_names and "textcat_multilabel" not in nlp.pipe_names:
            raise RuntimeError(f"model at {self.path} has no text categoriser")
        return _LoadedTextcat(nlp)


class _LoadedTextcat:
    def __init__(self, nlp):
        self.nlp = nlp

    def predict(self, texts):
        return [list(doc.cats.items()) for doc in self.nlp.pipe(list(texts), batch_size=32)]


@dataclass(frozen=True)
class SentenceEncoder:
    """A sentence-transformers encoder (default ``paraphrase-MiniLM-L6-v2``)."""

    name: str = "paraphrase-MiniLM-L6-v2"
    dim: int = 384

    def key(self) -> tuple:
        return ("sentence-encoder", self.name)

    def load(self):
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as exc:
            raise RuntimeError("sentence-transformers is required for the trained encoder") from exc
        model = SentenceTransformer(model_folder(self.name) if os.path.sep in self.name else self.name)
        return _LoadedEncoder(model)


class _LoadedEncoder:
    def __init__(self, model):
        self.model = model

    def encode(self, texts):
        return self.model.encode(list(texts), show_progress_bar=False)
