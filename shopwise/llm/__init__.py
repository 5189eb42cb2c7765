"""Jobs that prepare documents, dialogues and vectors as model training data."""
