"""End-to-end jobs that read a source, transform it and publish the result."""
