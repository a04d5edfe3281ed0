SELECT _id, id FROM harmonized_documents
