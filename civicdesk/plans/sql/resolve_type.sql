SELECT _id, type FROM harmonized_documents
