"""Load jobs that build each layer from its upstream layer."""
