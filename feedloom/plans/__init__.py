"""End-to-end jobs: detail and control loads, publishing, folder loads and merges."""
