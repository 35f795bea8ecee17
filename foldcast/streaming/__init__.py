"""Streaming features and scores, updated as files arrive and consistent with the batch jobs."""
