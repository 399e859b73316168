"""Readers of the document feed and its companions, and durable result stores."""
