"""Readers and writers: corpus lines, stored models, scores, versioned folders."""
