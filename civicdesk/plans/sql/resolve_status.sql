SELECT _id, statut FROM harmonized_documents
