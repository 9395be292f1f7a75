"""Feed message formats: parsing into station rows and serialization."""
