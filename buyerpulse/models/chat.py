"""Language models that answer a prompt."""

import json
import os
import urllib.request
from dataclasses import dataclass
from typing import Protocol

# Instructions, context and question.
PROMPT_FORMAT = "%s\n\nContext:\n%s\n\nQuestion:\n%s\n\nAnswer:"


class LanguageModel(Protocol):
    """Called inside tasks, so it must be picklable. It raises an exception if it cannot answer."""

    name: str

    def complete(self, prompt: str) -> str:
        """The model's answer."""


@dataclass(frozen=True)
class ChatEndpoint:
    """A hosted model behind the widely used `/chat/completions` JSON interface.

    `key_variable` names the environment variable that holds the access key on the executors, which keeps
    the key itself out of plans and logs.
    """

    name: str
    url: str
    key_variable: str | None = None
    temperature: float = 0.2
    timeout_seconds: float = 60.0

    def complete(self, prompt: str) -> str:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        body = {
            "model": self.name,
            "temperature": self.temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
