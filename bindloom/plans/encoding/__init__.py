"""Encoding of SMILES strings into vocabularies, token ids, fingerprints and samples."""
