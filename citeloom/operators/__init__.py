"""DataFrame transformations and the models fitted on their output.

Ingestion:  links, articles
Graph:      graph, publications
Text:       corpus, tokens, phrases, tagger, preparation, tfidf
Vectors:    kmeans, pca and lda, all built on term_matrix (with sparse and seeding); centres, scores
Points:     points, cure (with agglomerate)
Mixtures:   mixtures, neighbours (with cells), tsne (with mesh)
Shared:     joins, ordering, blocks
"""
